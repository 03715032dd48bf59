"""Partner spreadsheet layouts: file-name keywords and exact header maps.

A header must match exactly, including line breaks and trailing spaces; a
second column with the same header carries a ``.1`` suffix.
"""

from __future__ import annotations

# Layouts in the order file-name keywords are tried ("moto" contains "oto").
LAYOUT_KEYWORDS = [
    ("MOTO", ["moto", "xe may", "xemay", "xe_may"]),
    ("TRAVEL", ["travel", "du lich", "dulich", "du_lich"]),
    ("VEHICLE", ["vehicle", "oto", "xe oto", "o to", "xe_oto"]),
    ("MEDICAL_SOCIAL", ["medical", "social", "bhyt", "bhxh", "medical-social", "medical_social"]),
    ("HEALTH", ["health", "suc khoe", "suckhoe", "suc_khoe"]),
]
LAYOUTS = [name for name, _ in LAYOUT_KEYWORDS]

# Header → field, per layout.
HEADER_MAPS: dict[str, dict[str, str]] = {
    "HEALTH": {
        "Ngày cập nhật": "modifiedAt", "STT": "row_number", "Sản phẩm": "majorName",
        "Số hợp đồng": "contractId", "Nhà bảo hiểm": "companyProviderName", "Code sale": "saleId",
        "Chương trình\nbảo hiểm": "programName", "Channel": "programCodeMiningChannel",
        "Hình thức \nthanh toán": "termsFeePaymentMethod", "Phí bảo hiểm": "feeInsurance",
        "Thông tin \nNgười được bảo hiểm": "peopleName", "Ngày tháng\nnăm sinh": "peopleDob",
        "Giới tính": "peopleGender", "Email": "peopleEmail", "Passport": "passport", "CCCD": "peopleLicense",
        "Địa chỉ liên hệ": "peopleAddress", "Thông tin \nBên mua bảo hiểm": "payerName",
        "Mối quan hệ\nđối với NĐBH": "peopleRelationship", "Ngày tháng\nnăm sinh.1": "payerDob",
        "CCCD/Passport": "payerLicense", "Số điện thoại": "payerPhone", "Địa chỉ liên hệ.1": "payerAddress",
        "Email.1": "payerEmail", "Ngoại trú": "outpatient_benefit", "Nha khoa": "dental_benefit",
        "Thai sản": "maternity_benefit", "Top-up": "topup_benefit", "Phí điều chỉnh": "feeAdjustment",
        "Số tiền\nthanh toán": "amountPay", "Ngày thanh toán": "payment_date",
        "Ngày hiệu lực": "contractStartDate", "Ngày kết thúc": "contractEndDate",
        "Số GCNBH": "certificateNumberProvider", "Thông tin xuất hóa đơn": "invoiceInfo",
        "Phone trên lead": "leadPhone", "Phone\nKhách hàng": "customerPhone", "Tên liên hệ": "contactName",
        "NOTE": "note",
    },
    "TRAVEL": {
        "Ngày": "upload_date", "Sản phẩm": "programName", "Số hợp đồng": "contractId",
        "Đối tác nhà BH": "companyProviderName", "Tên sale": "saleId", "Channel": "programCodeMiningChannel",
        "Hình thức thanh toán": "termsFeePaymentMethod", "Phí bảo hiểm": "feeInsurance",
        "Họ Và Tên": "peopleName", "Ngày sinh": "peopleDob", "CCCD/CMND/Pasport ID": "peopleLicense",
        "CCCD/CMND/Paspost ID": "peopleLicense", "Ngày thanh toán": "payment_date",
        "Ngày đi": "startDateJourney", "Ngày về": "endDateJourney", "Số ngày": "journey_days",
        "Nơi đến": "destination_text", "Phạm vi": "domesticOrInternational_text",
        "Gói tham gia": "packageName", "Plan tham gia": "packageName", "Họ tên người mua": "payerName",
        "Ngày sinh.1": "payerDob", "CCCD/CMND/Pasport ID người mua": "payerLicense",
        "CCCD/CMND/Paspost ID người mua": "payerLicense", "Số Điện thoại NMBH": "payerPhone",
    },
    "MOTO": {
        "Ngày update": "modifiedAt", "Sản phẩm": "majorName", "Số hợp đồng": "contractId",
        "Đối tác nhà bảo hiểm": "companyProviderName", "Code sale": "saleId", "Chương trình": "programName",
        "Channel": "programCodeMiningChannel", "Hình thức thanh toán": "termsFeePaymentMethod",
        "TỔNG PHÍ BẢO HIỂM": "feeInsurance", "BIỂN SỐ XE": "licensePlates", "SỐ KHUNG": "chassisNumber",
        "SỐ MÁY": "engineNumber", "LOẠI XE": "packageName", "NHÃN HIỆU XE": "maker",
        "TÊN KHÁCH HÀNG": "payerName", "SỐ ĐIỆN THOẠI": "payerPhone", "SỐ ĐIẸN THOẠI": "payerPhone",
        "Email": "payerEmail", "PHÍ BẢO HIỂM TNDS BẮT BUỘC": "feeMainBenefit",
        "PHÍ BẢO HIỂM TAI NẠN NNTX": "feeSideBenefit", "SỐ NĂM": "contractPeriodValue",
        "NGÀY CẤP ĐƠN": "issue_date", "NGÀY BẮT ĐẦU": "contractObjectStartDate",
        "NGÀY KẾT THÚC": "contractObjectEndDate",
    },
    "VEHICLE": {
        " ": "modifiedAt", "Sản phẩm": "majorName", "Sản Phẩm": "productName_2", "Số GCN": "contractId",
        "Đối tác nhà bảo hiểm": "companyProviderName", "Code sale": "saleId", "Chương trình": "programName",
        "Channel": "programCodeMiningChannel", "Hình thức thanh toán": "termsFeePaymentMethod",
        "Số tiền": "feeInsurance", "Tên khách hàng": "peopleName", "Số điện thoại": "peoplePhone",
        "email": "peopleEmail", "địa chỉ": "peopleAddress", "Biển số": "licensePlate",
        "Số Khung": "chassisNumber", "Số Máy": "engineNumber", "Trọng tải đối với xe tải": "weight",
        "Số chỗ ngồi": "seatNumber", "Loại xe": "vehicleType", "Hiệu xe": "brand", "Giá trị xe": "vehicleValue",
        "Mục đích sử dụng": "usagePurpose", "Năm SX": "manufactureYear", "Ngày thanh toán": "payment_date",
        "Giờ bắt đầu": "start_time", "Ngày bắt đầu hiệu lực": "contractObjectStartDate",
        "Giờ kết thúc": "end_time", "Ngày kết thúc hiệu lực": "contractObjectEndDate",
        "Số ngày bảo hiểm": "insurance_days", "Note": "note",
    },
    "MEDICAL_SOCIAL": {
        "Ngày update": "modifiedAt", "Sản phẩm": "programName", "Loại sản phẩm": "majorName",
        "Mã tờ khai": "contractId", "Đối tác NBH": "companyProviderName", "Code sales": "saleId",
        "Channel": "programCodeMiningChannel", "Phí Bảo hiểm": "feeInsurance",
        "Hình thức thanh toán": "termsFeePaymentMethod", "Họ tên NĐBH": "peopleName", "Ngày sinh": "peopleDob",
        "Giới tính": "peopleGender", "CCCD": "peopleLicense", "Địa chỉ": "peopleAddress", "SĐT": "peoplePhone",
        "Email": "peopleEmail", "Họ tên BMBH": "payerName", "Ngày sinh.1": "payerDob", "CCCD.1": "payerLicense",
        "Mối quan hệ với NĐBH": "peopleRelationship", "Địa chỉ.1": "payerAddress", "SĐT ": "payerPhone",
        "Email.1": "payerEmail", "Mã BHXH": "socialId", "Phương án KH": "renewal",
        "Ngày thanh toán": "payment_date", "Ngày bắt đầu": "contractObjectStartDate",
        "Ngày kết thúc": "contractObjectEndDate", "Trạng thái": "contractStatus",
    },
}

# Fields every layout requires once defaults are applied, and each layout's own list.
COMMON_REQUIRED = ["contractId", "peopleName", "majorName", "companyProviderName", "programName",
                   "termsFeePaymentMethod"]
LAYOUT_REQUIRED = {
    "HEALTH": ["contractStartDate", "contractEndDate", "peopleDob", "peopleGender", "payerName",
               "peopleRelationship", "payerPhone", "payerEmail", "feeInsurance", "amountPay", "payment_date",
               "saleId", "programCodeMiningChannel"],
    "TRAVEL": ["peopleDob", "peopleLicense", "payerName", "payerLicense", "startDateJourney", "endDateJourney",
               "journey_days", "feeInsurance", "payment_date", "packageName", "saleId", "programCodeMiningChannel"],
    "MOTO": ["payerName", "payerPhone", "payerEmail", "feeInsurance", "contractObjectStartDate",
             "contractObjectEndDate", "saleId", "programCodeMiningChannel"],
    "VEHICLE": [],
    "MEDICAL_SOCIAL": ["peopleDob", "peopleGender", "peopleLicense", "peopleAddress", "peopleRelationship",
                       "socialId", "renewal", "feeInsurance", "payment_date", "contractObjectStartDate",
                       "contractObjectEndDate", "saleId", "programCodeMiningChannel"],
}

# Default product line per layout when the sheet leaves it empty.
DEFAULT_MAJOR_NAME = {
    "TRAVEL": "Du lịch", "MOTO": "BHXM", "HEALTH": "Sức khỏe", "VEHICLE": "ô tô",
    "MEDICAL_SOCIAL": "Bảo hiểm y tế",
}


def all_fields() -> list[str]:
    seen: list[str] = []
    for m in HEADER_MAPS.values():
        for f in m.values():
            if f not in seen:
                seen.append(f)
    return seen

